"""Reports over readings and messages. Each report takes DataFrames and returns a DataFrame."""
