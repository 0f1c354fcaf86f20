"""End-to-end jobs over the banknote, occupancy, face and coin-trial tables."""
