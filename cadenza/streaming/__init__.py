"""Request log, serving, response and click-session streams."""
