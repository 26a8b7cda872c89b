"""Jobs that keep the vehicle register up to date from its change log."""
