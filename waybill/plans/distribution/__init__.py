"""Jobs for data distributed across two stores: placement, dual writes and reconciliation."""
