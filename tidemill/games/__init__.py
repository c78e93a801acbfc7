"""Offline reinforcement learning from an agent's game logs: transitions, returns, state values and policies."""
