"""Rating, forecasting and clustering models fitted to completed matches."""
