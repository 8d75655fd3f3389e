"""Jobs that load the dimension from tables, lists, schedules, logged responses and providers."""
