"""Reward reports: match wallet txs to reward programs and compute the amounts received."""
