"""Build, store and publish the star schema, and append it to the archive."""
