"""Text corpus preparation for language-model training. The rest of skyledger does not depend on this package."""
