-- include: monthly_sales
