"""Feature engineering, training and evaluation for the sentiment classifiers."""
