"""Point-in-time USD valuation of rewards and disposals."""
