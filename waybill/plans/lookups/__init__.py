"""Simple operational queries for the fleet, dispatch and accounting teams."""
