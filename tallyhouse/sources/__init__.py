"""Read and stage extracts from the operational database."""
