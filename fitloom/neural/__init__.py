"""Data-parallel training and scoring of small dense and convolutional networks on DataFrames."""
