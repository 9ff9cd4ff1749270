"""DataFrame operators: sales, windows, features, roll-up, reports, splits, tree, evaluation."""
