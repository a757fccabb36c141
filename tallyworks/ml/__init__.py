"""Feature preparation, classifiers and segmentation on MLlib."""
