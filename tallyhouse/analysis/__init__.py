"""Reports and studies on the star schema and the feature table."""
