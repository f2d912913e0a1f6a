"""Models trained on usage and subscriber records: prediction, segmentation, imputation and outlier detection."""
