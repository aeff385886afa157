"""Jobs that train models on stored events and score new events."""
