"""Linear, probabilistic, nearest-neighbour, max-margin and tree models, plus hyperparameter search."""
