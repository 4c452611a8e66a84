"""DataFrame operators.  Mutations are pure: they return the next state."""
