"""Reward program analytics: payouts, participation and discovery of unlisted programs."""
