"""Secret and personal data detection. Uses only built-in DataFrame functions, so no Python runs on the executors."""
