"""Service analytics built on the list request and directory call logs."""
