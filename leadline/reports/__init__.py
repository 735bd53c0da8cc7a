"""Reports over the warehouse tables. Each is a function that takes DataFrames and returns a DataFrame."""
