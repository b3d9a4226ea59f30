"""Parse delivered CSV lines and JSON price responses into typed, validated rows."""
