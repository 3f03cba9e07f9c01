"""Build, refresh, validate and repair each wallet's transaction history."""
