"""Graph analyses of songs and artists, based on listening sessions and shared names."""
