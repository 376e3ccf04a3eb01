"""Extension points for user-supplied models: the sentiment classifier and the persona judge."""
