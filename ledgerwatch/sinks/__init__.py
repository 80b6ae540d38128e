"""Writers: the alert store, the lake, the landing directory and the topic."""
