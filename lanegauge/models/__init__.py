"""Statistical models fitted over shipments and lane-month rates."""
