"""Training-data operators: sharding, mixing, packing, de-duplication, filtering, search and token files."""
