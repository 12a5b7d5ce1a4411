"""Business codes and the column expressions built on them."""
