"""Spatial joins. All are equi-joins on grid cells and remain correct at the poles and the antimeridian."""
