"""Domain jobs: member, quiz and course-sales warehouses, and the daily runs."""
