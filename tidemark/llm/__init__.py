"""Operators that prepare text, web pages and chats for language-model training."""
