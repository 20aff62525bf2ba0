"""Models trained on fund reports, using DataFrames for feature engineering and MLlib for distributed training."""
