"""Models trained on warehouse data for prediction, recommendation, segmentation and linkage."""
