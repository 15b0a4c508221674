"""Jobs and named reports that compose the operators over a folder of tables."""
