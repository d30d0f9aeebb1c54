"""End-to-end jobs built from the operators: threshold reports, detection,
account investigation, dataset preparation and table loads."""
