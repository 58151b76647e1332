"""Models trained with MLlib. Each is saved to an output directory with its evaluation metrics."""
