"""Schema definitions, input tables, published runs and temporary storage."""
