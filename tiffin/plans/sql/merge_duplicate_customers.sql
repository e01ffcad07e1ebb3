with keyed as (
  select *, nullif(lower(trim(customer_email)), '') as email from dim_customers
), people as (
  select *, case when email is null then customer_id else min(customer_id) over (partition by email) end as person from keyed
), counted as (
  select person, count(*) as orders
  from (select distinct * from fact_orders) f join people p on f.customer_id = p.customer_id group by person
)
select p.person as customer_id,
  arg_max(customer_name, p.customer_id) filter (customer_name <> '') as customer_name,
  arg_max(customer_email, p.customer_id) filter (customer_email <> '') as customer_email,
  arg_max(customer_phone, p.customer_id) filter (customer_phone <> '') as customer_phone,
  arg_max(customer_address, p.customer_id) filter (customer_address <> '') as customer_address,
  min(case when regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}') then try_cast(registration_date as date) end) as registration_date,
  count(*) as records,
  coalesce(any_value(c.orders), 0)::bigint as orders
from people p left join counted c on p.person = c.person
group by p.person
