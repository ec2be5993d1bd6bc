"""Jobs that take a Spark session and a tables folder and return a DataFrame."""
