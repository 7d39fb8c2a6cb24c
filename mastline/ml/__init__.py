"""Training data preparation, exact random sampling, fitting and evaluation for the carrying classifier."""
