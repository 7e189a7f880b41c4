"""Approximate matching of plays to songs, songs to their duplicates, and guests to users."""
