"""Reports on finance, maintenance, drivers, routes and fleet utilization."""
