"""Convert external data (marketplace exports and uploaded order files) to the standard tables."""
