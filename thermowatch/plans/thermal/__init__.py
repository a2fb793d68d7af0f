"""Temperature stability metrics per device."""
