"""Graph analysis of the hit log: pages connected by followed links, and visitors by shared IP addresses."""
