"""Jobs: each takes a Spark session and the folder of raw extracts and returns
a DataFrame.  ``model.ClaimsModel`` composes the shared intermediate frames."""
