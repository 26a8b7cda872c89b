"""Multi-hop graph queries over the hierarchy, the facts and the road network."""
