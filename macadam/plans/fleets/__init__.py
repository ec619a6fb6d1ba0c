"""Jobs for depots, fleets and recorded positions."""
