"""Writers for map layers, named documents and versioned tables."""
