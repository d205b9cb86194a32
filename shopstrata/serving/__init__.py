"""The serving layer: labelled bulk loads, keyed exports and report history tables."""
