"""MLlib-based risk classifiers and model evaluation."""
