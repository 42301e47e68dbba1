"""Reports and analyses composed from the operators, and the jobs that run them."""
