"""DataFrame -> DataFrame operators of the findings job."""
