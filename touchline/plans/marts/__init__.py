"""The staging view, the marts and their intermediate datasets."""
