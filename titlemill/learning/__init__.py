"""Models for missing-value imputation and catalog segmentation."""
