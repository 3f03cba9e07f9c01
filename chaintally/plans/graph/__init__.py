"""Graph analyses of co-spending and payments between addresses."""
