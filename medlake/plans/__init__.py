"""Jobs: read the landed and stored tables, run the operators, write the layers and return the result."""
