"""Input table readers, and output writers that do not corrupt data if a run is interrupted."""
