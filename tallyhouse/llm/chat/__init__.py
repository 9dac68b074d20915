"""Format conversations for fine-tuning using compiled chat templates."""
