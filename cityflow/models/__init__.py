"""The staging views, the marts built on them, and the tests declared for both."""
