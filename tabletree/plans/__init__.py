"""Multi-step workflows built from the operators: split, rebalance, fit, score, tune."""
