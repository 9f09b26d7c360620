"""Array code that runs inside tasks, each call on a batch of bounded size."""
