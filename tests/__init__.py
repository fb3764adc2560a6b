"""Library test suite. Sample data lakes are read from the directory set in TEST_DATA_DIR."""
